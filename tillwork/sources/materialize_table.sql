${first_purchase}
