SELECT customerid, firstname, lastname, gender, age FROM customers
ORDER BY rtrim(upper(lastname)), rtrim(upper(firstname)), customerid
