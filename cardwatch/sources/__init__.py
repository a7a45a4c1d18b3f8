"""Reading and writing the feeds: landed delivery files, the payments topic,
CSV and JSON files, a relational table and the keyed scored index."""
