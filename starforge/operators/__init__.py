"""DataFrame-to-DataFrame building blocks, parameterised by column names."""
