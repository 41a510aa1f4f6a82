"""Writers for audience files, lake tables and database tables."""
