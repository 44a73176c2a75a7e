"""Disease prediction models built on the datasets' visits, with distributed training and scoring."""
