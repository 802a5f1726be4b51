"""Structured Streaming jobs: the de-duplicated measure feed, the panel kept
current as readings arrive, and scores of arriving county-months."""
