"""Product, pricing and regional sales analyses over typed order lines and cities."""
