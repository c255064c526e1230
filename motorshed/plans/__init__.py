"""Jobs of the model: each reads the input tables, runs its plan and writes its tables."""
