"""NumPy kernels for the corpus operators. Each runs inside a task, on a block of data prepared by Spark."""
