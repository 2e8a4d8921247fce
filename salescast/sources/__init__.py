"""Sources of salescast."""
