"""Writers that publish target tables whole."""
