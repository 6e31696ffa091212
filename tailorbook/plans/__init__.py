"""Jobs that read the store tables from a folder and run one report or refresh."""
