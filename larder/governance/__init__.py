"""Cross-domain governance for data products: data contracts, privacy, and data and usage audits."""
