"""Customer journey analytics: sessions, funnels, paths and channel attribution."""
