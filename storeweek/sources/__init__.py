"""Reading and writing: feed tables, CSV files, landing trees, warehouse tables
and relational databases."""
