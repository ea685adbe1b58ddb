"""An analytics warehouse for question-and-answer forums, built on PySpark."""
