"""Functions of salescast."""
