"""sources of equiscope."""
