-- Close one year: check its orders, publish the revenue of each store and log the outcome.
-- Arguments: :year, :call_id, and the names :orders, :lines, :revenue and :log.
BEGIN
  DECLARE first_day DATE DEFAULT make_date(:year, 1, 1);
  DECLARE last_day DATE DEFAULT make_date(:year, 12, 31);
  DECLARE early_shipments, first_order, last_order BIGINT;
  DECLARE complaint STRING;

  DECLARE EXIT HANDLER FOR USER_RAISED_EXCEPTION
    INSERT INTO IDENTIFIER(:log)
    SELECT :call_id, current_timestamp(), :year, 'failed', early_shipments, 0, NULL, complaint;

  SET (early_shipments, first_order, last_order) = (
    SELECT count_if(shipped_date < order_date), min(order_id), max(order_id)
    FROM IDENTIFIER(:orders)
    WHERE order_date BETWEEN first_day AND last_day
  );

  IF early_shipments > 0 THEN
    SET complaint = early_shipments || ' orders of ' || :year || ' were shipped before they were placed';
    SELECT raise_error(complaint) FROM VALUES (1);
  END IF;

  -- The range of ids lets the scan skip the lines of other years.
  INSERT INTO IDENTIFIER(:revenue)
  SELECT :call_id, :year, store_id, sum(quantity * list_price * (1 - discount))
  FROM IDENTIFIER(:lines) JOIN IDENTIFIER(:orders) USING (order_id)
  WHERE order_date BETWEEN first_day AND last_day AND order_id BETWEEN first_order AND last_order
  GROUP BY store_id;

  INSERT INTO IDENTIFIER(:log)
  SELECT :call_id, current_timestamp(), :year, 'closed', 0, count(*), sum(net_revenue), NULL
  FROM IDENTIFIER(:revenue)
  WHERE call_id = :call_id;
END
