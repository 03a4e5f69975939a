"""Reports and jobs over the sales star, each a function of a ``SalesStar``."""
