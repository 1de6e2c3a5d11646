"""Distributed training of linear models: cached example blocks, sweeps (passes over the blocks), and optimizers."""
