"""DataFrame-in, DataFrame-out building blocks of training and scoring."""
