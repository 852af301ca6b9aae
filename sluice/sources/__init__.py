"""Sources: the landing-zone tables and folders of real CSV files."""
