"""Column expressions: token decoders and cell flattening."""
