"""Jobs that build, publish and refresh the warehouse."""
