"""Ad hoc analyses of tags, questions and users that supplement the standard reports."""
