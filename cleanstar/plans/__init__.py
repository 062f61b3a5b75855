"""Jobs and queries composed from the operators, each reading a data folder."""
