SELECT orderid, store, customer FROM purchases
