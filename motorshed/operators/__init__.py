"""DataFrame operators of the model; each returns a new lazy DataFrame."""
