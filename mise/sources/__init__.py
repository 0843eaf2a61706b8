"""Reading report tables and landed pages; publishing named datasets."""
