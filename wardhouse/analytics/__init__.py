"""Reports on patients, hospital operations, finance and care pathways."""
