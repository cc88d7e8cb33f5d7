SELECT store_id, city, division FROM stores
