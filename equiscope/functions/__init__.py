"""functions of equiscope."""
