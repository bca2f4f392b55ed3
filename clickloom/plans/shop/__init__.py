"""Next-day purchase prediction from a shop's click, favourite, add-to-cart and purchase events."""
