"""Statistical models for imputing missing values in the loan register and profiling lenders."""
