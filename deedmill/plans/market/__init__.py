"""Property market analytics from recorded documents: sales, prices, financing and volumes."""
