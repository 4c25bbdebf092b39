"""Jobs that combine sources, operators and models for the night-light panel."""
