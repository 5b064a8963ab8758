"""Analytics on the base tables: sales, sellers, buyers, baskets, fulfilment and geography."""
