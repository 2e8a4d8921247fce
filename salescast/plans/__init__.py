"""Plans of salescast."""
