"""Reports and analyses, each declared as a DataFrame plan over the cleaned events."""
