"""plans of equiscope."""
