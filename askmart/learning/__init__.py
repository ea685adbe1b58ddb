"""Statistical models of answer likelihood and question tags."""
