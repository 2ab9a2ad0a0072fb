SELECT * FROM {{harmonized_feeds}} WHERE network = 'CSN'
