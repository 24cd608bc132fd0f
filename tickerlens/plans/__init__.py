"""The reports, whole jobs with input and output locations, and the named-query catalog."""
