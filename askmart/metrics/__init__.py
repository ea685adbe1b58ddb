"""Named metrics that can be sliced by dimension and time grain."""
