"""Feed schemas and readers for landed (Bronze) tables and raw CSV files."""
