SELECT * FROM bids
