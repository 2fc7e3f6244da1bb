"""Reading and writing: table schemas, CSV exports, report files and stored tables."""
