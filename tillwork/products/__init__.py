"""Product analytics on nested events: rankings, engagement, catalogue history and market baskets."""
