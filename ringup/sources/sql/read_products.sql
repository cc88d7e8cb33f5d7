SELECT upc, description FROM products
