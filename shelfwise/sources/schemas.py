"""Schemas of the input tables."""

# Daily snapshot of days since the last sale, per venue (store) and item.
LAST_SOLD = """
    venue_key bigint, item_key bigint, retailer_key bigint, day_key int, days_not_sold int,
    item_quantity double, item_net_amount decimal(18,2)
"""

# 95th-percentile sales gap per item and retailer, versioned weekly.
GAP_THRESHOLDS = "item_key bigint, retailer_key bigint, end_day int, gap_p95 double"

# Ratio of current to base-period unit sales, versioned weekly.
VELOCITY_RATIOS = """
    item_key bigint, retailer_key bigint, base_day int, curr_day int, velocity_ratio double
"""

# Daily snapshots of demand spikes and their resets, by item and by subcategory.
DEMAND_SIGNALS = """
    signal_kind string, item_key bigint, subcategory_key bigint, retailer_key bigint,
    exec_day int, signal_day int
"""

# One row per item, with its subcategory in the current and historical hierarchies.
ITEM_DIM = """
    item_key bigint, subcategory_key bigint, history_subcategory_key bigint, item_desc string
"""

# One row per venue.
VENUE_DIM = "venue_key bigint, county_key bigint, venue_name string"

# One row per county, with its geographic cluster.
COUNTIES = "county_key bigint, county_code string, cluster_id bigint"

# Daily inventory and unit sales per SKU and store, appended in batches.
INVENTORY_FACTS = """
    item_dim_key bigint, venue_dim_key bigint, vendor_dim_key bigint, retailer_sku string,
    store_num bigint, dc_num bigint, dc_venue_dim_key bigint, transaction_date date, upc string,
    onsite_onhand_qty int, offsite_onhand_qty int, claims_onhand_qty int, on_order_qty int,
    unit_cost decimal(18,2), unit_sell decimal(18,2), status string, inv_status_dim_key bigint,
    vendor_pack_cost decimal(18,2), item_on_shelf_date date, item_off_shelf_dt date,
    markdown_status_cd string, vendor_num bigint, vendor_num_raw string, mds_fam_id bigint,
    onsite_onhand_ext_cost decimal(18,2), offsite_onhand_ext_cost decimal(18,2),
    on_order_ext_cost decimal(18,2), vendor_nbr_long bigint, item_loc_nbr string,
    avg_wk_tot_onhand_qty double, item_status_dim_key bigint, item_status string,
    item_effective_date_dim_key int, item_effective_date date, item_no_of_eff_days int,
    item_out_of_stock_date_dim_key int, item_out_of_stock_date date, item_no_of_oos_days int,
    phase_in_out_qty int, phase_in_out_retailer_sku string, phase_in_out_type_dim_key bigint,
    phase_in_out_type string, unit_qty int, file_date date, file_id bigint, tm_dim_key int
"""

# String attributes of a purchase-order line, in source column order.
PO_ATTRIBUTES = (
    "po_num",
    "po_order_date",
    "po_last_chg_date",
    "po_ship_date",
    "po_cancel_date",
    "po_must_arrive_date",
    "po_orig_mabd_date",
    "po_original_cancel_date",
    "po_process_date",
    "po_received_date",
    "new_item_flag",
    "po_status",
    "step_status",
    "transfer_type",
    "po_vendor_num",
    "po_vendor_num_dept",
    "po_vendor_num_seq",
    "col_ppd",
    "otb_month",
    "club_po_type",
    "dept_num",
    "receiver_num",
    "carrier_name_receiving",
    "rcvr_lock_sw",
    "rcvd_flag_polr",
    "pa_print_flag",
    "fresh_flag",
    "mds_fam_id",
    "source_po_type",
    "source_po_id",
    "segment_status",
    "event_desc",
    "seg_status",
    "item_desc",
    "retailer_sku",
    "cat",
    "cat_desc",
    "subcat",
    "subcat_desc",
    "signing_desc",
    "upc",
    "rdh_total_store",
    "rdh_gmm",
)

# Purchase-order lines, delivered in batches.
PO_LINES = "po_dim_key bigint, file_id bigint, " + ", ".join(
    f"{name} string" for name in PO_ATTRIBUTES
)

# Raw lines of inbound pipe-delimited files.
FEED_LINES = "feed string, file_name string, line_no bigint, line_text string"

# Column definitions for each text feed.
FEED_LAYOUTS = "feed string, column_no int, column_name string, column_type string"

# Rows from a retailer's dated feed files, with source file location and date metadata.
DATED_FEED = """
    feed_type string, region_name string, calendar_dt date, file_name string, posted_dt date,
    store_nbr bigint, item_nbr bigint, wanted_qty int, available_qty int, remark string
"""
