"""Models trained on the corpus with Spark. Only their coefficients are collected to the driver."""
