"""streaming of equiscope."""
