"""Ten business reports, each implemented on both the base layer and the star layer.

Results can differ between layers. The fact tables exclude orders with no matching customer or no
purchase timestamp, and order items with no matching seller or product. The order fact table also
includes orders that have no items or no payments.
"""
