-- uses: attach_pos_store, order_cities
SELECT city, * EXCLUDE (city) FROM attach_pos_store SEMI JOIN order_cities USING (city)
