"""Revenue, product, customer and delivery analytics built on the star schema."""
