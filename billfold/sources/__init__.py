"""Read feeds and reference lists from tables, CSV files, workbooks and a landing directory."""
