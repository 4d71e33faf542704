"""DataFrame -> DataFrame operators over the price history and its derived datasets."""
