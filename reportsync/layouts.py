"""Column names of the stored tables, in the order of each report's header."""

TICKET_CELLS = """
    cinema_name cinema_code sale_type sold_at ticket_count ticket_price service_fee agency_fee
    paid_amount pay_tool pay_tool_code min_price subsidy_payer discount_info discount_amount
    agent_discount_info agent_discount_amount promo_code promo_name channel channel_code clerk ticket_no
    film_name hall_name show_date show_time seat ticket_kind order_no refund_order_no agent_order_no
    region_name printed_at coupon_template refund_channel_code refund_channel card_no coupon_code
    print_clerk_no pay_seq hall_code film_code coupon_template_code card_policy region_code clerk_no
    pickup_clerk member_no phone show_no merchant_order_no payment_ref film_origin film_language
    hall_type other_fee card_type promo_type is_subsidised card_cinema_code card_cinema_name
    coupon_cinema_code coupon_cinema_name refund_fee sub_channel coupon_no
""".split()

GOODS_CELLS = """
    sold_at cinema_name order_no refund_order_no sale_type channel clerk_no clerk goods_class goods_name
    combo_alias goods_code quantity unit list_price sale_price combo_contents pay_tool paid_amount
    discount_info discount_amount promo_code promo_name subsidy_payer till sale_place stock_place
    picked_up_at pickup_clerk_no pickup_clerk pickup_till external_ref agent_order_no coupon_template
    refund_channel_code refund_channel cinema_code region_name card_no coupon_code goods_class_code
    combo_code pay_tool_code pay_seq channel_code coupon_template_code region_code member_no phone
    merchant_order_no payment_ref agent_discount_info agent_discount_amount promo_type card_cinema_code
    card_cinema_name coupon_cinema_code coupon_cinema_name class_1 class_2 class_3 coupon_no
""".split()

CARD_ISSUE_CELLS = """
    issued_at opened_at cinema_name order_no card_no card_type card_policy card_policy_code is_physical
    card_fee_due card_fee_paid opening_amount member_fee pay_tool pay_tool_code sale_mode channel
    channel_code clerk_no clerk till card_count is_recharged recharge_amount cinema_code region_name
    region_code member_no merchant_order_no payment_ref valid_until
""".split()

RECHARGE_CELLS = """
    recharged_at cinema_name cinema_code region_name order_no card_no card_type_code card_type
    card_policy_code card_policy recharge_amount sale_mode face_value balance_after pay_tool_code
    pay_tool channel channel_code clerk clerk_no card_cinema_name card_cinema_code card_region_name
    recharge_kind card_region_code region_code member_no merchant_order_no payment_ref buyer_name
    buyer_code
""".split()

SPEND_CELLS = """
    spent_at cinema_name cinema_code region_name order_no card_no card_type card_type_code card_policy
    card_policy_code product_kind product_name ticket_count hall_name show_at product_price spent_amount
    channel clerk clerk_no card_cinema_name card_cinema_code card_region_name card_region_code
    region_code member_no refund_fee
""".split()

COUPON_CELLS = """
    cinema_name cinema_code region_name redeemed_at order_no channel channel_code coupon_type
    coupon_type_code coupon_template coupon_template_code coupon_class coupon_source coupon_batch
    coupon_code coupon_count face_value base_price max_amount order_amount ticket_amount goods_amount
    coupon_paid coupon_paid_tickets coupon_paid_goods value_less_paid price_less_paid top_up_amount
    subsidy_payer subsidy_amount film_name show_date show_time hall_name issued_at coupon_cinema_name
    coupon_cinema_code coupon_region_name clerk_no clerk seller_no seller coupon_region_code region_code
    hall_code member_no valid_until buyer_name buyer_code coupon_no
""".split()

STOCK_CELLS = """
    cinema_name cinema_code counted_at goods_code goods_class goods_class_code goods_name unit
    opening_qty opening_amount purchase_qty purchase_amount return_qty return_amount transfer_in_qty
    transfer_in_amount transfer_out_qty transfer_out_amount recall_qty recall_amount issue_qty
    issue_amount average_cost waste_qty waste_amount sold_qty sold_amount adjust_qty adjust_amount
    closing_qty closing_amount waste_ratio class_1 opening_gross purchase_gross return_gross
    transfer_in_gross transfer_out_gross recall_gross issue_gross waste_gross sold_gross adjust_gross
    closing_gross waste_ratio_gross
""".split()

SCREENING_CELLS = """
    cinema_name film_name film_alias film_origin hall_name hall_type show_date show_time show_count
    box_office attendance average_price service_fee agency_fee total_income local_amount local_tickets
    local_refund_amount local_refund_tickets online_amount online_tickets online_refund_amount
    online_refund_tickets refund_tickets refund_amount late_entry_tickets late_entry_amount seats
    occupancy film_code film_language film_version show_no cinema_code region_name other_fee hall_code
    film_minutes
""".split()
