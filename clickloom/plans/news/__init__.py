"""Jobs that turn a news site's raw click log into article recommendations."""
