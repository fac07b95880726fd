"""Analytics on ingested events: domains, creators, titles and the networks between them."""
