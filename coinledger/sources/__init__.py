"""Reading and writing: table folders, snapshot validation, the raw archive, fetching."""
