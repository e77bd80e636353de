"""Jobs: each takes its inputs and an output folder, writes its outputs and returns its result."""
