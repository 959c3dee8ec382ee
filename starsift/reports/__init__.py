"""Reports on ratings, sentiment, complaint topics, developer replies and store listings."""
