"""Operations for preparing language-model training data: duplicates, filters, sharding, packing."""
