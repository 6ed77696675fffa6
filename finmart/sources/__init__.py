"""Source readers for landed CSV files, landed JSON responses, seed files and table exports."""
