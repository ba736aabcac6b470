"""operators of equiscope."""
