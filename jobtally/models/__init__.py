"""Machine learning models trained on the tables: regression, imputation, classification and clustering."""
