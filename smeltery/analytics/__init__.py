"""Reports that supplement the two marts: customers, sales trends, order flow, products and sketch-based estimates."""
