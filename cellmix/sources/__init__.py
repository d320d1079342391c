"""Reading and writing: the store's tables, the landed feed, file-system checks and safe publishing."""
