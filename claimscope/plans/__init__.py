"""Jobs that read a data folder, and the dashboard tab dossiers."""
